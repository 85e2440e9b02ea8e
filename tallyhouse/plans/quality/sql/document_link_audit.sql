with entries as (
    select doc_id as fact_id, unnest(doc_data.votes) as target from doc_store where doc_type = 'fact'
), ids as (
    select target from entries where target is not null
    union
    select doc_id from doc_store where doc_type = 'vote'
), counted as (
    select target, count(fact_id) as links, count(distinct fact_id) as facts
    from ids left join entries using (target)
    group by target
), judged as (
    select target as doc_id, case
        when doc_store.doc_id is null then 'dangling'
        when doc_type is distinct from 'vote' then 'wrong_type'
        when links = 0 then 'unlisted'
        when facts > 1 then 'shared'
        when links > 1 then 'repeated' end as problem, links, facts
    from counted left join doc_store on doc_store.doc_id = target
)
select * from judged where problem is not null
