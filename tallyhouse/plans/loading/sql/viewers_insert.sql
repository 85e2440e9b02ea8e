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
), judged as (
    select *, case
        when not well_formed then 'malformed'
        when viewerid is null then 'missing_key'
        when age_group is not null and age_group not in (select age_groupid from agegroup)
            or county is not null and county not in (select countyid from county)
            or category is not null and category not in (select catid from viewercategory) then 'unknown_reference'
        when viewerid in (select viewerid from viewers) then 'duplicate'
    end as fault
    from records
)
select feed_id, viewerid, age_group, county, category,
    coalesce(fault, if(feed_id = min(feed_id) over (partition by viewerid, fault), 'accepted', 'duplicate')) as outcome
from judged
