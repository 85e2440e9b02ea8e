with latest as (
    select partname, countyid from participant_feed
    qualify row_number() over (partition by partname order by received_at desc, feed_id desc) = 1
)
select partname, p.countyid as old_countyid, l.countyid as new_countyid
from participants p
join latest l using (partname)
where p.countyid != l.countyid
