with marked as (
    select *, votedate = max(votedate) over (partition by viewerid, edition_year, partname) as kept
    from votes semi join participants using (partname)
    where vote is not null and edition_year is not null
), totals as (
    select edition_year, partname, sum(vote)::bigint as points, (sum(vote) filter (kept))::bigint as recount_points,
        count(*) filter (not kept) as dropped_votes
    from marked
    group by edition_year, partname
)
select *, rank() over (partition by edition_year order by points desc) as place,
    rank() over (partition by edition_year order by recount_points desc) as recount_place
from totals
