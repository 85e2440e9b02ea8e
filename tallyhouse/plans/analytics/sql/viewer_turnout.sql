with roll as (
    select *, unnest((select list(edyear) from edition)) as edyear from viewers
), active as (
    select distinct viewerid, edition_year as edyear, true as voted from votes
)
select edyear, county, age_group, count(*) as registered, count(voted) as voters, count(voted) / count(*) as turnout
from roll
left join active using (viewerid, edyear)
group by edyear, county, age_group
