with totals as (
    select edition_year, partname as participant_name, votemode as vote_mode, count(vote) as total_votes,
        edition_year || ':vote:' || partname || ':' || upper(left(votemode, 1)) as vote_id
    from votes
    join viewers using (viewerid)
    join participants using (partname)
    join edition on edyear = edition_year
    join agegroup on age_groupid = age_group
    join viewercategory on catid = category
    where votemode is not null and edition_year in (2021, 2023)
    group by all
), expected as (
    select vote_id as doc_id, 'vote' as doc_type, edition_year, participant_name, vote_mode, total_votes,
        null::varchar[] as links
    from totals
    qualify row_number() over (partition by vote_id order by vote_mode, participant_name) = 1
    union all
    select edition_year || ':fact:' || participant_name, 'fact', edition_year, participant_name, null, null,
        list_sort(list(distinct vote_id))
    from totals
    group by edition_year, participant_name
), held as (
    select doc_id, doc_type, doc_data.edition_year, doc_data.participant_name, doc_data.vote_mode,
        doc_data.total_votes, list_sort(doc_data.votes) as links
    from doc_store
    where split_part(doc_id, ':', 1) in ('2021', '2023')
)
select coalesce(held.doc_id, expected.doc_id) as doc_id,
    held.total_votes as stored_total, expected.total_votes as warehouse_total,
    len(held.links)::int as stored_links, len(expected.links)::int as warehouse_links,
    case when held.doc_id is null then 'missing' when expected.doc_id is null then 'extra' else 'different' end
        as problem
from held full join expected on held.doc_id = expected.doc_id
where held is distinct from expected
