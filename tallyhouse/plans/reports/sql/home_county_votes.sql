with home_votes as (
    select *
    from votes
    join viewers using (viewerid)
    join participants using (partname)
    join county using (countyid)
    where viewers.county = countyid and category = (select catid from viewercategory where catname = 'Audience')
), yearly as (
    select countyname, partname, edition_year, count(vote) as total_votes from home_votes group by all
)
select countyname, partname, total_votes
from yearly
where edition_year in (2021, 2023)
order by countyname nulls last, partname, edition_year
