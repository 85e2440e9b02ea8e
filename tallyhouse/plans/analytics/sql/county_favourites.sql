select edition_year, countyid,
    (row_number() over (partition by edition_year, countyid order by sum(vote) desc, partname))::int as place,
    countyname, partname, sum(vote)::bigint as points
from votes
semi join participants using (partname)
join viewers using (viewerid)
join county on countyid = viewers.county
where vote is not null and edition_year is not null
group by edition_year, countyid, countyname, partname
qualify place <= 3
