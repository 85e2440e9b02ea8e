with parsed as (
    select distinct feed_id, viewerid, case when json_valid(body) then body end as body from viewer_feed
), usable as (
    select * from parsed
    where viewerid is not null and json_type(body) = 'OBJECT' and list_bool_and([
        len([name for name in json_keys(body) if name = field]) <= 1 and (
            coalesce(json_type(body, '$.' || field), 'NULL') = 'NULL'
            or (json_type(body, '$.' || field) in ('BIGINT', 'UBIGINT')
                and try_cast(json_extract_string(body, '$.' || field) as bigint) is not null))
        for field in ['age_group', 'county', 'category']
    ])
), restated as (
    select viewerid,
        try_cast(json_extract_string(body, '$.age_group') as bigint) as age_group,
        try_cast(json_extract_string(body, '$.county') as bigint) as county,
        if(json_type(body, '$.category') is null, 1, try_cast(json_extract_string(body, '$.category') as bigint))
            as category
    from usable
    qualify feed_id = max(feed_id) over (partition by viewerid)
), viewers_now as (
    from restated union all from viewers anti join restated using (viewerid)
), corrected as (
    select partname, countyid from participant_feed semi join participants using (partname)
    qualify row_number() over (partition by partname order by received_at desc, feed_id desc) = 1
), participants_now as (
    from corrected union all from participants anti join corrected using (partname)
), described as (
    select votes.*, category, age_group, countyname, viewers_now.county = countyid as at_home
    from votes
    join viewers_now using (viewerid)
    join viewercategory on catid = category
    join participants_now using (partname)
    left join county using (countyid)
    where edition_year is not null
)
select 'main' as fact, edition_year as editionyear, partname as participantname, category as viewercat, votemode,
    age_group as vieweragegrp, countyname, count(vote) as totalvotes
from described
join edition on edyear = edition_year
join agegroup on age_groupid = age_group
where votemode is not null
group by all
union all
select 'home', edition_year, partname, category, null, null, countyname, count(vote)
from described
where at_home and countyname is not null
group by all
