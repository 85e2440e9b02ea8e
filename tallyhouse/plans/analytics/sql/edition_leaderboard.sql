select edition_year, partname, count(*) as total_votes, sum(vote)::bigint as points, avg(vote) as mean_score,
    count(distinct viewerid) as voters, rank() over (partition by edition_year order by sum(vote) desc) as place
from votes semi join participants using (partname)
where vote is not null and edition_year is not null
group by edition_year, partname
