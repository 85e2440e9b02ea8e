with flows as (
    select edition_year, county as from_county, countyid as to_county, count(*) as total_votes
    from votes
    join viewers using (viewerid)
    join participants using (partname)
    where vote is not null and edition_year is not null and county is not null and countyid is not null
    group by all
), shares as (
    select *, total_votes / sum(total_votes) over (partition by edition_year, from_county) as vote_share,
        sum(total_votes) over (partition by edition_year, to_county)
            / sum(total_votes) over (partition by edition_year) as usual_share
    from flows
)
select * exclude (usual_share), vote_share / usual_share as lift from shares
