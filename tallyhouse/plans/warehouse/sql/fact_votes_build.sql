with priced as (
    select *,
        case
            when edition_year is null then 0.00
            when votemode in ('Facebook', 'Instagram') then if(edition_year <= 2021, 0.20, 0.50)
            when votemode in ('Web', 'Phone') then if(edition_year <= 2021, 0.50, 1.00)
            else 0.00
        end as price
    from votes
)
select edition_year as editionyear, partname as participantname, votemode, category as viewercat,
    age_group as vieweragegrp, count(vote) as totalvotes, countyname, price::decimal(10, 2) as voteincome
from priced
join viewers using (viewerid)
join participants using (partname)
join edition on edyear = edition_year
join agegroup on age_groupid = age_group
join viewercategory on catid = category
left join county using (countyid)
where votemode is not null
group by all
