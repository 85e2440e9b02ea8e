select edition_year as editionyear, partname as participantname, countyname, votemode,
    age_group as vieweragegrp, count(vote) as totalvotes
from votes
join viewers using (viewerid)
join participants using (partname)
join edition on edyear = edition_year
join agegroup on age_groupid = age_group
join viewercategory on catid = category
join county using (countyid)
where votemode is not null and countyname is not null and edition_year in (2021, 2023)
group by all
order by editionyear, participantname, totalvotes desc, votemode, vieweragegrp
