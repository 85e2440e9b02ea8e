with matched as (
    select * from votes join viewers using (viewerid) semi join participants using (partname)
)
select viewerid, votedate, partname, 'edition_year' as column_name from matched where edition_year is null
union all select viewerid, votedate, partname, 'votemode' from matched where votemode is null
union all select viewerid, votedate, partname, 'category' from matched where category is null
union all select viewerid, votedate, partname, 'age_group' from matched where age_group is null
