with totals as (
    select edition_year, partname as participant_name, votemode as vote_mode, count(vote) as total_votes
    from votes
    join viewers using (viewerid)
    join participants using (partname)
    join edition on edyear = edition_year
    join agegroup on age_groupid = age_group
    join viewercategory on catid = category
    where votemode is not null and edition_year in (2021, 2023)
    group by all
)
select * from totals
union all
select * from wide_cells anti join totals using (edition_year, participant_name)
