with entries as (
    select *, edition_year || ':vote:' || participant_name || ':' || upper(left(vote_mode, 1)) as doc_id from wide_cells
)
select edition_year, participant_name, vote_mode, e.doc_id,
    case when s.doc_id is not null then 'exists'
        when row_number() over same_id = 1 then 'inserted'
        else 'collision' end as outcome,
    if(s.doc_id is null, first_value(figure) over same_id, s.doc_data.total_votes) as stored_total
from entries e
left join doc_store s on s.doc_id = e.doc_id
window same_id as (partition by e.doc_id order by vote_mode)
