with links as (
    select doc_id as fact_id, doc_data.edition_year, doc_data.participant_name,
        generate_subscripts(doc_data.votes, 1) as link_no, unnest(doc_data.votes) as vote_id
    from doc_store
    where doc_type = 'fact'
)
select fact_id, edition_year, participant_name, doc_data.vote_mode, doc_data.total_votes
from links
join doc_store on doc_id = vote_id
where doc_type = 'vote' and doc_data.vote_mode is not null
qualify link_no = max(link_no) over (partition by fact_id, doc_data.vote_mode)
