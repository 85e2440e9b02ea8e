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
select edition_year as editionyear, countyname, votemode,
    sum(if(vote is null, 0.00, price))::decimal(38, 2) as totalincome
from priced
join viewers using (viewerid)
join participants using (partname)
join edition on edyear = edition_year
join agegroup on age_groupid = age_group
join viewercategory on catid = category
join county using (countyid)
where votemode is not null and countyname is not null and edition_year in (2021, 2023)
group by all
order by all
