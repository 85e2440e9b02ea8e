with traced as (
    select edition_year, vote, countyname,
        w.viewerid is not null and p.partname is not null as matched,
        votemode is not null and edyear is not null and age_groupid is not null and catid is not null as keyed
    from votes v
    left join viewers w on w.viewerid = v.viewerid
    left join participants p on p.partname = v.partname
    left join edition on edyear = edition_year
    left join agegroup on age_groupid = age_group
    left join viewercategory on catid = category
    left join county c on c.countyid = p.countyid
)
select edition_year, count(vote) as source_votes,
    count(vote) filter (not matched) as unmatched_votes,
    count(vote) filter (matched and not keyed) as quarantined_votes,
    count(vote) filter (matched and keyed) as fact_votes,
    count(vote) filter (matched and keyed and countyname is not null) as summary_votes
from traced
group by edition_year
