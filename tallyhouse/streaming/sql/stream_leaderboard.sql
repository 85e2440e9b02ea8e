select edition_year,
    (row_number() over (partition by edition_year order by sum(vote) desc, partname))::int as place,
    partname, sum(vote)::bigint as points, count(*) as total_votes
from votes semi join participants using (partname)
where vote is not null and edition_year is not null
group by edition_year, partname
qualify place <= 10
