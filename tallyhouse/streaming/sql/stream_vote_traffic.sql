with windowed as (
    select *, date_trunc('minute', votedate) - to_minutes(unnest(range(5))) as window_start from votes
)
select window_start, votemode, count(*) as vote_rows, count(vote) as scored_rows,
    coalesce(sum(vote), 0)::bigint as points
from windowed
group by all
