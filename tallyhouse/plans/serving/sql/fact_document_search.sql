with facts as (
    select doc_id, doc_data.participant_name, doc_data.edition_year, doc_data.votes as links
    from doc_store
    where doc_type = 'fact'
)
select doc_id, participant_name, edition_year, generate_subscripts(links, 1)::int as link_no, unnest(links) as vote_id
from facts
union all
select doc_id, participant_name, edition_year, 0, null from facts where coalesce(len(links), 0) = 0
