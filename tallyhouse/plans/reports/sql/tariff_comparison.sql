with counted as (
    select edition_year, votemode, count(*) as vote_rows,
        (case
            when edition_year is null then 0.00
            when votemode in ('Facebook', 'Instagram') then if(edition_year <= 2021, 0.20, 0.50)
            when votemode in ('Web', 'Phone') then if(edition_year <= 2021, 0.50, 1.00)
            else 0.00
        end)::decimal(10, 2) as price,
        if(edition_year in (2021, 2023), price, 0.00) as other_price
    from votes
    group by edition_year, votemode
)
select *, (price * vote_rows)::decimal(38, 2) as income,
    ((other_price - price) * vote_rows)::decimal(38, 2) as income_change
from counted
order by edition_year nulls last, votemode nulls last
