with priced as (
    select *,
        case
            when edition_year is null then 0.00
            when votemode in ('Facebook', 'Instagram') then if(edition_year <= 2021, 0.20, 0.50)
            when votemode in ('Web', 'Phone') then if(edition_year <= 2021, 0.50, 1.00)
            else 0.00
        end as price
    from votes
), by_viewer as (
    select viewerid, votedate, partname, true as in_viewer_report
    from votes
    join viewers using (viewerid)
    join county on countyid = viewers.county
    join viewercategory on catid = category
    where catname = 'Audience'
), by_participant as (
    select viewerid, votedate, partname, true as in_participant_report
    from votes
    join viewers using (viewerid)
    join participants using (partname)
    join edition on edyear = edition_year
    join agegroup on age_groupid = age_group
    join viewercategory on catid = category
    join county using (countyid)
    where votemode is not null and vote is not null and countyname is not null
), sums as (
    select edition_year, votemode,
        sum(if(in_viewer_report, price, 0.00))::decimal(38, 2) as viewer_income,
        sum(if(in_participant_report, price, 0.00))::decimal(38, 2) as participant_income,
        sum(if(in_viewer_report and in_participant_report, price, 0.00))::decimal(38, 2) as shared_income
    from priced
    left join by_viewer using (viewerid, votedate, partname)
    left join by_participant using (viewerid, votedate, partname)
    where edition_year in (2021, 2023)
    group by edition_year, votemode
)
select *, viewer_income - shared_income as viewer_only, participant_income - shared_income as participant_only
from sums
