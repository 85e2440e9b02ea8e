select 'vote_feed' as table_name, feed_id as row_id, 'votemode' as column_name, votemode as bad_value
from vote_feed where votemode not in ('Phone', 'Facebook', 'Instagram', 'Web')
union
select 'vote_feed', feed_id, 'vote', vote::varchar from vote_feed where vote not between 1 and 5
union
select 'viewercategory', catid, 'catname', catname from viewercategory where catname not in ('Jury', 'Audience')
