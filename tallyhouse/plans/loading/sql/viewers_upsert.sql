with parsed as (
    select distinct feed_id, viewerid, case when json_valid(body) then body end as body from viewer_feed
), typed as (
    select *, coalesce(json_type(body) = 'OBJECT', false) and list_bool_and([
        coalesce(json_type(body, '$.' || field), 'NULL') = 'NULL'
        or (json_type(body, '$.' || field) in ('BIGINT', 'UBIGINT')
            and try_cast(json_extract_string(body, '$.' || field) as bigint) is not null)
        for field in ['age_group', 'county', 'category']
    ]) as well_formed
    from parsed
), records as (
    select feed_id, viewerid, well_formed,
        if(well_formed, try_cast(json_extract_string(body, '$.age_group') as bigint), null) as age_group,
        if(well_formed, try_cast(json_extract_string(body, '$.county') as bigint), null) as county,
        case when not well_formed then null
            when json_type(body, '$.category') is null then 1
            else try_cast(json_extract_string(body, '$.category') as bigint) end as category
    from typed
), winners as (
    select * from records
    where well_formed and viewerid is not null
    qualify feed_id = max(feed_id) over (partition by viewerid)
)
select w.viewerid, w.age_group, w.county, w.category, case
    when v.viewerid is null then 'inserted'
    when w.age_group is distinct from v.age_group
        or w.county is distinct from v.county
        or w.category is distinct from v.category then 'updated'
    else 'unchanged' end as outcome
from winners w
left join viewers v on v.viewerid = w.viewerid
union all
select *, 'unchanged' from viewers anti join winners using (viewerid)
