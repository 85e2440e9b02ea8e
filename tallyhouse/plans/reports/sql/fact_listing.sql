select edition_year as editionyear, partname as participantname, votemode, count(vote) as totalvotes
from votes
join viewers using (viewerid)
join participants using (partname)
join edition on edyear = edition_year
join agegroup on age_groupid = age_group
join viewercategory on catid = category
where votemode is not null and edition_year in (2021, 2023)
group by edition_year, partname, votemode, category, age_group
