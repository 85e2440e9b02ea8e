select a.partname as partname_a, b.partname as partname_b, count(*) as ballots,
    count(*) filter (a.vote > b.vote) as wins_a,
    count(*) filter (a.vote < b.vote) as wins_b,
    count(*) filter (a.vote = b.vote) as draws
from votes a
join votes b using (viewerid, votedate)
where a.partname < b.partname and a.vote is not null and b.vote is not null
group by a.partname, b.partname
