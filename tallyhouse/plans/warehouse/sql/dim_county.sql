select row_number() over (order by countyname) as countyid, countyname, count(*) as participants
from participants
join county using (countyid)
where countyname is not null
group by countyname
