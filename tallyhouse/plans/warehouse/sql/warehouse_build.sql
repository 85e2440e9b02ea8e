with loaded as (
    select *
    from votes
    join viewers using (viewerid)
    join participants using (partname)
    join edition on edyear = edition_year
    join agegroup on age_groupid = age_group
    join viewercategory on catid = category
    left join county using (countyid)
    where votemode is not null
), main as (
    select count(vote) as n from loaded group by edition_year, partname, votemode, category, age_group
), summary as (
    select count(vote) as n from loaded where countyname is not null group by edition_year, partname, votemode, age_group
), home as (
    select count(vote) as n
    from votes
    join viewers using (viewerid)
    join participants using (partname)
    join county using (countyid)
    join viewercategory on catid = category
    where viewers.county = countyid and countyname is not null and edition_year is not null
    group by edition_year, partname, category
)
select 'dim_edition' as table_name, count(*) as row_count, null::bigint as total_votes from edition
union all select 'dim_age', count(*), null from agegroup
union all select 'dim_category', count(*), null from viewercategory
union all select 'dim_county', count(distinct countyname), null from participants join county using (countyid)
union all select 'dim_participant', count(*), null from participants
union all select 'fact_votes', count(*), coalesce(sum(n), 0)::bigint from main
union all select 'fact_votes_summary', count(*), coalesce(sum(n), 0)::bigint from summary
union all select 'fact_county_votes', count(*), coalesce(sum(n), 0)::bigint from home
