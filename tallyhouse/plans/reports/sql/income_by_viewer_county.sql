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
select countyname, edition_year, votemode, sum(price)::decimal(38, 2) as totalincome
from priced
join viewers using (viewerid)
join county on countyid = viewers.county
where edition_year in (2021, 2023) and category = (select catid from viewercategory where catname = 'Audience')
group by all
order by all nulls last
