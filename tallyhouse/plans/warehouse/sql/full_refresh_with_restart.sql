with loaded as (
    select edition_year, partname, votemode, count(vote) as n
    from votes
    join viewers using (viewerid)
    join participants using (partname)
    join edition on edyear = edition_year
    join agegroup on age_groupid = age_group
    join viewercategory on catid = category
    where votemode is not null
    group by edition_year, partname, votemode, category, age_group
), measured as (
    select edition_year, count(n) as fact_rows, count(distinct partname) as names,
        count(distinct (partname, votemode)) filter (n is not null) as vote_documents,
        coalesce(sum(n), 0)::bigint as total
    from (values (2021::bigint), (2023)) as chosen (edition_year)
    left join loaded using (edition_year)
    group by edition_year
)
select edition_year, fact_rows, names as wide_rows, names as fact_documents, vote_documents,
    total as fact_total, total as wide_total, total as export_total
from measured
