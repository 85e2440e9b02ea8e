select row_number() over (order by votedate, viewerid) as ballot_no, viewerid, votedate,
    count(*) as vote_rows, coalesce(sum(vote), 0)::bigint as points
from votes
group by viewerid, votedate
