with sides as (
    select edition_year, partname,
        count(*) filter (catname = 'Jury') as jury_votes,
        count(*) filter (catname = 'Audience') as audience_votes,
        sum(vote) filter (catname = 'Jury') as jury_points,
        sum(vote) filter (catname = 'Audience') as audience_points
    from votes
    semi join participants using (partname)
    join viewers using (viewerid)
    join viewercategory on catid = category
    where vote is not null and edition_year is not null and catname in ('Jury', 'Audience')
    group by edition_year, partname
)
select edition_year, partname, jury_votes, audience_votes,
    jury_points / jury_votes as jury_mean, audience_points / audience_votes as audience_mean,
    case sign(jury_points * audience_votes - audience_points * jury_votes)
        when 1 then 'Jury' when -1 then 'Audience' when 0 then 'Equal' end as favoured_by
from sides
