with yearly as (
    select countyname, partname as participantname, edition_year, category, count(vote) as totalvotes
    from votes
    join viewers using (viewerid)
    join participants using (partname)
    join county using (countyid)
    where viewers.county = countyid and countyname is not null
    group by all
)
select countyname, participantname, totalvotes
from yearly
where edition_year in (2021, 2023) and category = (select catid from viewercategory where catname = 'Audience')
order by countyname, participantname, edition_year
