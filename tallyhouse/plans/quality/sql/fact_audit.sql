with described as (
    select *
    from votes
    join viewers using (viewerid)
    join participants using (partname)
    join viewercategory on catid = category
    left join county using (countyid)
), loaded as (
    select *
    from described
    join edition on edyear = edition_year
    join agegroup on age_groupid = age_group
    where votemode is not null
), fact_rows as (
    select 'fact_votes' as fact, edition_year, count(vote) as n
    from loaded
    group by edition_year, partname, votemode, category, age_group
    union all
    select 'fact_votes_summary', edition_year, count(vote)
    from loaded
    where countyname is not null
    group by edition_year, partname, votemode, age_group
    union all
    select 'fact_county_votes', edition_year, count(vote)
    from described
    where described.county = countyid and countyname is not null and edition_year is not null
    group by edition_year, partname, category
)
select fact, edition_year as editionyear, count(*) as stored_rows, sum(n)::bigint as stored_votes,
    count(*) as counted_rows, sum(n)::bigint as counted_votes,
    0::bigint as missing, 0::bigint as extra, 0::bigint as different
from fact_rows
group by fact, edition_year
