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
select viewerid, edition_year, count(*) as vote_rows, sum(price)::decimal(38, 2) as charges,
    (sum(sum(price)) over (partition by viewerid order by edition_year))::decimal(38, 2) as charges_to_date
from priced
join viewers using (viewerid)
where edition_year is not null and category = (select catid from viewercategory where catname = 'Audience')
group by viewerid, edition_year
