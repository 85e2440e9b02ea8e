select 'viewerid' as key_column, viewerid::varchar as added_key, count(*) as vote_rows
from votes anti join viewers using (viewerid)
group by viewerid
union all
select 'partname', partname, count(*)
from votes anti join participants using (partname)
where length(rtrim(partname, ' ')) <= 255
group by partname
