with shares as (
    select edition_year as editionyear, age_group as vieweragegrp, votemode, count(*) as total_votes,
        count(*) / sum(count(*)) over (partition by edition_year, age_group) as vote_share
    from votes
    join viewers using (viewerid)
    join participants using (partname)
    join edition on edyear = edition_year
    join agegroup on age_groupid = age_group
    join viewercategory on catid = category
    where votemode is not null and vote is not null
    group by edition_year, age_group, votemode
)
select this.*, earlier.total_votes as previous_votes, earlier.vote_share as previous_share
from shares this
left join shares earlier on earlier.editionyear = this.editionyear - 1
    and earlier.vieweragegrp = this.vieweragegrp and earlier.votemode = this.votemode
