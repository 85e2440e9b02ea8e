select distinct r.feed_id as record_id, v.feed_id as vote_id, viewerid,
    (epoch_us(v.received_at) - epoch_us(r.received_at)) // 1000000 as delay_seconds
from viewer_feed r
join vote_feed v using (viewerid)
where v.received_at between r.received_at and r.received_at + interval 3600 second
