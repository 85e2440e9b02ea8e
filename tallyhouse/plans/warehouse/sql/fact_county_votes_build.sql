select edition_year as editionyear, countyname, partname as participantname, category as viewercategory,
    count(vote) as totalvotes
from votes
join viewers using (viewerid)
join participants using (partname)
join county using (countyid)
join viewercategory on catid = category
where viewers.county = countyid and countyname is not null and edition_year is not null
group by all
