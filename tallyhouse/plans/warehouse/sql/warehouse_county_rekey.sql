with members as (
    select dense_rank() over (order by countyname) as member, countyname, partname, countyid
    from participants
    join county using (countyid)
    where countyname is not null
), counted as (
    select partname,
        count(vote) filter (
            votemode is not null
            and edition_year in (select edyear from edition)
            and age_group in (select age_groupid from agegroup)
        ) as main,
        count(vote) filter (edition_year is not null and viewers.county = countyid) as home
    from votes
    join viewers using (viewerid)
    join viewercategory on catid = category
    join members using (partname)
    group by all
)
select countyname as old_countyname, member as old_countyid, countyname, member as countyid, count(*) as participants,
    coalesce(sum(main), 0)::bigint as fact_votes, coalesce(sum(main), 0)::bigint as summary_votes,
    coalesce(sum(home), 0)::bigint as home_votes
from members
left join counted using (partname)
group by countyname, member
