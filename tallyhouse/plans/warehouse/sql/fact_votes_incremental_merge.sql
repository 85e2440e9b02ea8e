with dated as (
    select distinct *,
        case when regexp_full_match(votedate, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') and votedate not like '0000%'
            then try_strptime(votedate, '%Y-%m-%d %H:%M:%S') end as moment
    from vote_feed
), checked as (
    select *, coalesce(
        moment is not null
        and viewerid in (select viewerid from viewers)
        and partname in (select partname from participants)
        and length(rtrim(partname, ' ')) <= 50
        and (edition_year is null or edition_year in (select edyear from edition))
        and (votemode is null or votemode in ('Phone', 'Facebook', 'Instagram', 'Web'))
        and (vote is null or vote between 1 and 5), false) as sound
    from dated
), firsts as (
    select viewerid, moment as votedate, votemode, vote, edition_year, partname from checked
    where sound
    qualify feed_id = min(feed_id) over (partition by viewerid, moment, partname)
), together as (
    select *, false as is_new from votes
    union all by name
    select *, true as is_new from firsts anti join votes using (viewerid, votedate, partname)
)
select edition_year as editionyear, partname as participantname, votemode, category as viewercat,
    age_group as vieweragegrp, count(vote) as totalvotes, count(vote) filter (is_new) as added_votes
from together
join viewers using (viewerid)
join participants using (partname)
join edition on edyear = edition_year
join agegroup on age_groupid = age_group
join viewercategory on catid = category
where votemode is not null
group by all
