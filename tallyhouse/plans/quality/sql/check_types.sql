with dated as (
    select distinct *,
        case when regexp_full_match(votedate, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') and votedate not like '0000%'
            then try_strptime(votedate, '%Y-%m-%d %H:%M:%S') end as moment
    from vote_feed
), misfits (table_name, row_key, column_name, text) as (
    select 'vote_feed', feed_id::varchar, 'votedate', votedate from dated where votedate is not null and moment is null
    union all
    select 'vote_feed', feed_id::varchar, 'votemode', votemode from dated where length(rtrim(votemode, ' ')) > 10
    union all
    select 'vote_feed', feed_id::varchar, 'partname', partname from dated where length(rtrim(partname, ' ')) > 50
    union all
    select 'participants', partname, 'partname', partname from participants where length(rtrim(partname, ' ')) > 100
    union all
    select 'edition', edyear::varchar, 'edpresenter', edpresenter from edition where length(rtrim(edpresenter, ' ')) > 100
)
select table_name, row_key, column_name, length(rtrim(text, ' '))::int as value_length from misfits
