with latest as (
    select partname, countyid from participant_feed
    qualify row_number() over (partition by partname order by received_at desc, feed_id desc) = 1
)
select p.partname, p.countyid as old_countyid,
    if(l.partname is null, p.countyid, l.countyid) as countyid,
    l.partname is not null as was_matched
from participants p
left join latest l on l.partname = p.partname
