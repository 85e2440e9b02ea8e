select count(distinct (edition_year, partname)) as fact_documents,
    count(distinct (edition_year, partname, votemode)) as vote_documents
from votes
join viewers using (viewerid)
join participants using (partname)
join edition on edyear = edition_year
join agegroup on age_groupid = age_group
join viewercategory on catid = category
where votemode is not null and edition_year in (2021, 2023)
