with ballots as (
    select viewerid, votedate, count(*) as vote_rows,
        votedate > lag(votedate) over (partition by viewerid order by votedate) + interval 600 second as after_pause
    from votes
    group by viewerid, votedate
), numbered as (
    select *, count(*) filter (after_pause) over (partition by viewerid order by votedate) as session_no from ballots
)
select viewerid, min(votedate) as first_vote, max(votedate) as last_vote, sum(vote_rows)::bigint as vote_rows,
    count(*) as ballots
from numbered
group by viewerid, session_no
