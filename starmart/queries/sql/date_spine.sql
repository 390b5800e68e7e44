SELECT date_day FROM dim_date
