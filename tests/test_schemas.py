"""Every job returns its documented columns and types, also on tables with nulls and repeats."""

import os

import pytest

from marquee.oracle_sql import ORACLE_SQL
from marquee.plans import jobs
from tests.conftest import data_root

RECORD = ("adult:boolean,backdrop_path:string,genre_ids:array<int>,id:int,original_language:string,"
          "original_title:string,overview:string,popularity:double,poster_path:string,release_date:string,"
          "title:string,video:boolean,vote_average:double,vote_count:int")
CATALOG_TEXT = ",".join(f"{c}:string" for c in [
    "id", "name", "year", "rating", "certificate", "duration", "genre", "votes", "gross_income",
    "directors_id", "directors_name", "stars_id", "stars_name", "description"])
CLEAN = ("id:string,name:string,year:string,rating:double,certificate:string,duration:int,genre:array<string>,"
         "votes:int,gross_income:double,directors_id:array<string>,directors_name:array<string>,stars_id:string,"
         "stars_name:string,description:string")
TOP = ("id:string,name:string,year:string,genre:array<string>,rating:double,votes:int,weighted_rating:double,"
       "directors_id:array<string>,directors_name:array<string>")

EXPECTED = {
    "ingest_raw_movies": CATALOG_TEXT,
    "clean_movies": CLEAN,
    "clean_movies_trim_only": CLEAN,
    "catalog_rejects": CATALOG_TEXT + ",reason:string",
    "eligible_movies": CLEAN,
    "top_100_movies": TOP,
    "top_100_movies_vote_separators": TOP,
    "income_by_genre": "genre:string,avg_gross_income:double",
    "directors_income": "director_name:string,avg_gross_income:double",
    "movies_in_certificate_category": "certificate:string,count:bigint",
    "highest_grossing_movies": "id:string,name:string,year:string,genre:string,gross_income:double,max_gross_income:double",
    "lowest_grossing_movies": "id:string,name:string,year:string,genre:string,gross_income:double,min_gross_income:double",
    "movie_duration_percentage": "duration:string,percentage:double",
    "approx_gross_quantiles_by_genre": "genre:string,n:bigint,p50:double,p90:double",
    "publish_reports": "table_name:string,row_count:bigint",
    "genre_dimension": "id:int,name:string",
    "page_movie_records": "page:int,fetch_id:bigint,position:int," + RECORD,
    "movies_and_genres": ("movie_id:int,overview:string,popularity:double,vote_average:double,vote_count:int,"
                          "video:boolean,original_title:string,release_date:string,adult:boolean,"
                          "original_language:string,backdrop_path:string,title:string,poster_path:string,"
                          "genre_name:string"),
    "credit_fetch_outcomes": "request_id:bigint,movie_id:int,attempts:int,last_status:int,outcome:string",
    "movie_cast": ("movie_id:int,adult:boolean,gender:int,known_for_department:string,name:string,"
                   "original_name:string,popularity:float,profile_path:string,cast_id:int,character:string,"
                   "credit_id:string,order:int"),
    "enrich_movies": "table_name:string,row_count:bigint",
    "publish_page_messages": "fetch_id:bigint,position:int,key:binary,value:binary",
    "page_vote_totals": "key:string,total_vote_count:double",
    "movies_total_ratings": "key:string,total_vote_count:double",
    "movie_vote_totals_by_movie": "movie_id:int,total_vote_count:double,messages:bigint",
    "land_movie_messages": "key:string,topic:string,partition:int,offset:bigint,timestamp:timestamp," + RECORD,
    "latest_movie_snapshot": ("movie_id:int,title:string,original_title:string,original_language:string,"
                              "release_date:string,popularity:double,vote_average:double,vote_count:int,"
                              "seen_at:timestamp,partition:int,offset:bigint"),
    "approx_distinct_movies_by_key": "key:string,messages:bigint,distinct_movies:bigint",
    "credit_fetch_retry_budget": "outcome:string,attempts:int,requests:bigint,share:double",
    "director_filmography": "director_id:string,director_name:string,films:bigint,avg_rating:double,total_gross:double",
    "cast_size_by_genre": "genre_name:string,movies:bigint,avg_cast_size:double,max_cast_size:bigint",
    "late_messages_by_hour": "hour:timestamp,messages:bigint,late:bigint,share_late:double,max_delay_seconds:double",
    "genre_popularity_by_week": ("week:timestamp,genre_id:int,genre_name:string,messages:bigint,avg_popularity:double,"
                                 "avg_vote_average:double"),
    "credit_rate_limits_by_hour": ("hour:timestamp,attempts:bigint,rate_limited:bigint,connection_failures:bigint,"
                                   "share_rate_limited:double"),
    "top_rated_page_drift": ("page:int,fetch_id:bigint,previous_fetch_id:bigint,movie_id:int,previous_position:int,"
                             "position:int,shift:int"),
    "vote_count_growth_by_movie": ("movie_id:int,first_vote_count:int,latest_vote_count:int,growth:bigint,"
                                   "sightings:bigint,first_seen:timestamp,last_seen:timestamp"),
    "catalog_cube": "genre:string,certificate:string,duration:string,movies:bigint,avg_gross_income:double,avg_rating:double",
    "unified_movies": ("title_id:string,movie_id:int,name:string,certificate:string,gross_income:double,title:string,"
                       "release_date:string,vote_average:double,vote_count:int"),
    "deduplicate_movie_feed": "topic:string,partition:int,offset:bigint,timestamp:timestamp,key:binary,value:binary",
    "now_playing_runs": "movie_id:int,first_seen:timestamp,last_seen:timestamp,messages:bigint,votes_gained:bigint",
}


def schema_string(df):
    return ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)


# Jobs with reference SQL are type-checked where they are compared with it.
WITHOUT_SQL = sorted(set(EXPECTED) - set(ORACLE_SQL))


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_columns_and_types(spark, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root(), "odd"))
    assert schema_string(df) == EXPECTED[name]
    df.collect()
