with sides as (
    select edition_year, partname,
        count(*) filter (county = countyid) as home_votes, count(*) filter (county != countyid) as away_votes,
        avg(vote) filter (county = countyid) as home_mean, avg(vote) filter (county != countyid) as away_mean
    from votes
    join viewers using (viewerid)
    join participants using (partname)
    where vote is not null and edition_year is not null and county is not null and countyid is not null
    group by edition_year, partname
)
select *, home_mean / nullif(away_mean, 0) as score_ratio, home_votes / (home_votes + away_votes) as home_share
from sides
