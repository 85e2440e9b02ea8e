select edition_year, partname, votemode, count(vote) as total_votes
from votes
where edition_year is not null and votemode is not null
group by all
