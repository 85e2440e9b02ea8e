select viewerid, votedate, partname, count(*) as deliveries, count(distinct feed_id) as sends,
    count(distinct (votemode, vote, edition_year)) as variants
from vote_feed
where viewerid is not null and votedate is not null and partname is not null
group by viewerid, votedate, partname
having count(*) > 1
