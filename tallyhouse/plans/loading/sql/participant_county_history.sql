with changes as (
    select partname, countyid, null::timestamp as valid_from from participants
    union all
    select partname, countyid, received_at
    from participant_feed semi join participants using (partname)
    qualify row_number() over (partition by partname, received_at order by feed_id desc) = 1
), starts as (
    select * from changes
    qualify valid_from is null
        or countyid is distinct from lag(countyid) over (partition by partname order by valid_from nulls first)
)
select partname, (row_number() over timeline)::int as period_no, countyid, valid_from,
    lead(valid_from) over timeline as valid_to
from starts
window timeline as (partition by partname order by valid_from nulls first)
