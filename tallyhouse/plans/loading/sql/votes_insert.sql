with dated as (
    select distinct *,
        case when regexp_full_match(votedate, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') and votedate not like '0000%'
            then try_strptime(votedate, '%Y-%m-%d %H:%M:%S') end as moment
    from vote_feed
), judged as (
    select *, case
        when viewerid is null or votedate is null or partname is null then 'missing_key'
        when moment is null then 'bad_date'
        when length(rtrim(partname, ' ')) > 50 or length(rtrim(votemode, ' ')) > 10 then 'too_long'
        when votemode not in ('Phone', 'Facebook', 'Instagram', 'Web') then 'bad_mode'
        when vote not between 1 and 5 then 'bad_score'
        when viewerid not in (select viewerid from viewers) then 'unknown_viewer'
        when edition_year is not null and edition_year not in (select edyear from edition) then 'unknown_edition'
        when partname not in (select partname from participants) then 'unknown_participant'
        when exists (
            select 1 from votes v
            where v.viewerid = dated.viewerid and v.votedate = dated.moment and v.partname = dated.partname
        ) then 'duplicate'
    end as fault
    from dated
)
select feed_id, moment as votedate,
    coalesce(fault, if(feed_id = min(feed_id) over same_key, 'accepted', 'duplicate')) as outcome
from judged
window same_key as (partition by viewerid, moment, partname, fault)
