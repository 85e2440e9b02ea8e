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
), identified as (
    select *, edition_year || ':vote:' || participant_name || ':' || upper(left(vote_mode, 1)) as vote_id from totals
)
select null::varchar as doc_id, null::varchar as doc_type, *, null::varchar as vote_ids from totals
union all
select edition_year || ':fact:' || participant_name, 'fact', edition_year, participant_name, null, null,
    array_to_string(list_sort(list(distinct vote_id)), '|')
from identified
group by edition_year, participant_name
