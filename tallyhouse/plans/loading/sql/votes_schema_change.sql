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
select votedate, votemode, vote, edition_year, partname, countyid, price::decimal(10, 2) as voteincome
from priced
left join participants using (partname)
