with recursive ballots as (
    select viewerid, votedate, list({'name': partname, 'score': vote} order by partname) as scores
    from votes
    where vote is not null
    group by viewerid, votedate
    having count(*) >= 3
), links as (
    select distinct a.viewerid, b.viewerid as other
    from ballots a join ballots b using (votedate, scores)
    where a.viewerid != b.viewerid
), reached (viewerid, origin) as (
    select viewerid, viewerid from links
    union
    select other, origin from reached join links using (viewerid) where origin < other
)
select viewerid, min(origin) as ring_id, count(*) over (partition by min(origin)) as ring_size
from reached
group by viewerid
