select edition_year, partname, count(*) as vote_rows, count(vote) as scored_rows,
    min(votedate) as first_vote, max(votedate) as last_vote
from votes
group by all
