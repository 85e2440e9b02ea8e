select partname, edyear, age_group_desc, catname, votemode, count(vote) as total_votes
from votes
join viewers using (viewerid)
join participants using (partname)
join edition on edyear = edition_year
join agegroup on age_groupid = age_group
join viewercategory on catid = category
where edyear in (2021, 2023)
group by all
order by all nulls last
