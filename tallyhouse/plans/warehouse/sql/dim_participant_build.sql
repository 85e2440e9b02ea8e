select partname as participantname,
    if(countyname is null, null, dense_rank() over (order by countyname nulls last)) as countyid,
    countyname
from participants
left join county using (countyid)
