with cohorts as (
    select viewerid, min(edition_year) as cohort_year from votes group by viewerid
), sizes as (
    select cohort_year, count(*) as cohort_size from cohorts group by cohort_year
)
select cohort_year, edition_year, count(distinct viewerid) as voters, cohort_size,
    count(distinct viewerid) / cohort_size as retention
from votes
join cohorts using (viewerid)
join sizes using (cohort_year)
where edition_year is not null
group by cohort_year, edition_year, cohort_size
