with corrections as (
    select * from participant_feed
    qualify row_number() over (partition by partname, received_at order by feed_id desc) = 1
), credited as (
    select edition_year, vote, p.countyid as original, if(c.feed_id is null, p.countyid, c.countyid) as countyid
    from votes v
    join participants p on p.partname = v.partname
    asof left join corrections c on c.partname = v.partname and v.votedate >= c.received_at
)
select edition_year, countyid, count(vote) as total_votes,
    count(vote) filter (countyid is distinct from original) as moved_votes
from credited
group by edition_year, countyid
