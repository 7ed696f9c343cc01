-- Stored zone, weather, air-quality and trip tables and the integrated trip
-- table, stated over the raw tables for DuckDB.  Each query file appends its
-- final SELECT to these common table expressions.
WITH
zones_clean AS (
    SELECT source_file,
           CASE WHEN trim(LocationID, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(LocationID, ' ') END AS lid,
           CASE WHEN trim(Borough, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(Borough, ' ') END AS borough,
           CASE WHEN trim(Zone, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(Zone, ' ') END AS zone,
           CASE WHEN trim(service_zone, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(service_zone, ' ') END AS service_zone
    FROM taxi_zones
),
zones_typed AS (
    SELECT *, TRY_CAST(trunc(try_cast(lid AS DOUBLE)) AS INTEGER) AS location_id FROM zones_clean
),
zones_s AS (
    SELECT location_id, borough, zone, service_zone
    FROM zones_typed
    WHERE location_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY source_file DESC, borough DESC, zone DESC, service_zone DESC) = 1
),
weather_clean AS (
    SELECT source_file,
           CASE WHEN trim(year, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(year, ' ') END AS year_t,
           CASE WHEN trim(month, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(month, ' ') END AS month_t,
           CASE WHEN trim(day, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(day, ' ') END AS day_t,
           CASE WHEN trim(hour, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(hour, ' ') END AS hour_t,
           CASE WHEN trim(temp, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(temp, ' ') END AS temp_t,
           CASE WHEN trim(rhum, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(rhum, ' ') END AS rhum_t,
           CASE WHEN trim(prcp, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(prcp, ' ') END AS prcp_t,
           CASE WHEN trim(snwd, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(snwd, ' ') END AS snwd_t,
           CASE WHEN trim(wdir, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(wdir, ' ') END AS wdir_t,
           CASE WHEN trim(wspd, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(wspd, ' ') END AS wspd_t,
           CASE WHEN trim(wpgt, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(wpgt, ' ') END AS wpgt_t,
           CASE WHEN trim(pres, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(pres, ' ') END AS pres_t,
           CASE WHEN trim(cldc, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(cldc, ' ') END AS cldc_t,
           CASE WHEN trim(coco, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(coco, ' ') END AS coco_t,
           CASE WHEN trim(humidity, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(humidity, ' ') END AS humidity_t
    FROM weather
),
weather_typed AS (
    SELECT *,
           TRY_CAST(trunc(try_cast(year_t AS DOUBLE)) AS INTEGER) AS year,
           TRY_CAST(trunc(try_cast(month_t AS DOUBLE)) AS INTEGER) AS month,
           TRY_CAST(trunc(try_cast(day_t AS DOUBLE)) AS INTEGER) AS day,
           TRY_CAST(trunc(try_cast(hour_t AS DOUBLE)) AS INTEGER) AS hour,
           try_cast(temp_t AS DOUBLE) AS temp,
           try_cast(rhum_t AS DOUBLE) AS rhum,
           try_cast(prcp_t AS DOUBLE) AS prcp,
           try_cast(snwd_t AS DOUBLE) AS snwd,
           try_cast(wdir_t AS DOUBLE) AS wdir,
           try_cast(wspd_t AS DOUBLE) AS wspd,
           try_cast(wpgt_t AS DOUBLE) AS wpgt,
           try_cast(pres_t AS DOUBLE) AS pres,
           try_cast(cldc_t AS DOUBLE) AS cldc,
           TRY_CAST(trunc(try_cast(coco_t AS DOUBLE)) AS INTEGER) AS coco,
           try_cast(humidity_t AS DOUBLE) AS humidity
    FROM weather_clean
),
weather_checked AS (
    SELECT *,
           CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31 AND hour BETWEEN 0 AND 23
                THEN try_cast(printf('%04d-%02d-%02d %02d:00:00', year, month, day, hour) AS TIMESTAMP) END AS observation_timestamp
    FROM weather_typed
),
weather_s AS (
    SELECT year, month, day, hour, temp, rhum, prcp, coco, humidity
    FROM weather_checked
    WHERE (temp_t IS NULL OR temp IS NOT NULL) AND (rhum_t IS NULL OR rhum IS NOT NULL)
      AND (prcp_t IS NULL OR prcp IS NOT NULL) AND (snwd_t IS NULL OR snwd IS NOT NULL)
      AND (wdir_t IS NULL OR wdir IS NOT NULL) AND (wspd_t IS NULL OR wspd IS NOT NULL)
      AND (wpgt_t IS NULL OR wpgt IS NOT NULL) AND (pres_t IS NULL OR pres IS NOT NULL)
      AND (cldc_t IS NULL OR cldc IS NOT NULL) AND (coco_t IS NULL OR coco IS NOT NULL)
      AND (humidity_t IS NULL OR humidity IS NOT NULL)
      AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND hour IS NOT NULL
      AND observation_timestamp IS NOT NULL
      AND (rhum IS NULL OR (rhum >= 0 AND rhum <= 100))
      AND (prcp IS NULL OR prcp >= 0) AND (snwd IS NULL OR snwd >= 0)
    QUALIFY row_number() OVER (PARTITION BY year, month, day, hour ORDER BY source_file DESC, temp DESC, rhum DESC, prcp DESC, coco DESC) = 1
),
air_clean AS (
    SELECT source_file,
           CASE WHEN trim(state_name, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(state_name, ' ') END AS state_name,
           CASE WHEN trim(county_name, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(county_name, ' ') END AS county_name,
           CASE WHEN trim(state_code, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(state_code, ' ') END AS state_code,
           CASE WHEN trim(county_code, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(county_code, ' ') END AS county_code,
           CASE WHEN trim(site_num, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(site_num, ' ') END AS site_num,
           CASE WHEN trim(parameter_code, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(parameter_code, ' ') END AS parameter_code,
           CASE WHEN trim(poc, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(poc, ' ') END AS poc_t,
           CASE WHEN trim(date_local, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(date_local, ' ') END AS date_local_t,
           CASE WHEN trim(time_local, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(time_local, ' ') END AS time_local,
           CASE WHEN trim(date_gmt, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(date_gmt, ' ') END AS date_gmt_t,
           CASE WHEN trim(date_of_last_change, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(date_of_last_change, ' ') END AS dolc_t,
           CASE WHEN trim(latitude, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(latitude, ' ') END AS latitude_t,
           CASE WHEN trim(longitude, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(longitude, ' ') END AS longitude_t,
           CASE WHEN trim(sample_measurement, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(sample_measurement, ' ') END AS sm_t,
           CASE WHEN trim(mdl, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(mdl, ' ') END AS mdl_t,
           CASE WHEN trim(uncertainty, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(uncertainty, ' ') END AS unc_t,
           CASE WHEN trim(aqi, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(aqi, ' ') END AS aqi_t,
           CASE WHEN trim(parameter_name, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(parameter_name, ' ') END AS parameter_name,
           CASE WHEN trim(units_of_measure, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(units_of_measure, ' ') END AS units_of_measure
    FROM air_quality
),
air_typed AS (
    SELECT *,
           TRY_CAST(trunc(try_cast(poc_t AS DOUBLE)) AS INTEGER) AS poc,
           CASE WHEN regexp_matches(date_local_t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_cast(date_local_t AS DATE) END AS date_local,
           CASE WHEN regexp_matches(date_gmt_t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_cast(date_gmt_t AS DATE) END AS date_gmt,
           CASE WHEN regexp_matches(dolc_t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_cast(dolc_t AS DATE) END AS date_of_last_change,
           try_cast(latitude_t AS DOUBLE) AS latitude,
           try_cast(longitude_t AS DOUBLE) AS longitude,
           try_cast(sm_t AS DOUBLE) AS sample_measurement,
           try_cast(mdl_t AS DOUBLE) AS mdl,
           try_cast(unc_t AS DOUBLE) AS uncertainty,
           TRY_CAST(trunc(try_cast(aqi_t AS DOUBLE)) AS INTEGER) AS aqi,
           CASE WHEN regexp_matches(concat_ws(' ', date_local_t, time_local), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$')
                THEN try_cast(concat_ws(' ', date_local_t, time_local) || ':00' AS TIMESTAMP) END AS observation_timestamp
    FROM air_clean
),
air_s AS (
    SELECT state_code, county_code, site_num, parameter_code, poc, date_local, time_local,
           parameter_name, units_of_measure, state_name, county_name, sample_measurement, aqi, observation_timestamp
    FROM air_typed
    WHERE (poc_t IS NULL OR poc IS NOT NULL) AND (date_local_t IS NULL OR date_local IS NOT NULL)
      AND (date_gmt_t IS NULL OR date_gmt IS NOT NULL) AND (dolc_t IS NULL OR date_of_last_change IS NOT NULL)
      AND (latitude_t IS NULL OR latitude IS NOT NULL) AND (longitude_t IS NULL OR longitude IS NOT NULL)
      AND (sm_t IS NULL OR sample_measurement IS NOT NULL) AND (mdl_t IS NULL OR mdl IS NOT NULL)
      AND (unc_t IS NULL OR uncertainty IS NOT NULL) AND (aqi_t IS NULL OR aqi IS NOT NULL)
      AND state_code IS NOT NULL AND county_code IS NOT NULL AND site_num IS NOT NULL AND parameter_code IS NOT NULL
      AND poc IS NOT NULL AND date_local IS NOT NULL AND time_local IS NOT NULL AND observation_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY state_code, county_code, site_num, parameter_code, poc, date_local, time_local
                               ORDER BY source_file DESC, sample_measurement DESC, aqi DESC) = 1
),
air_hourly AS (
    SELECT date_trunc('hour', observation_timestamp) AS air_quality_hour,
           avg(sample_measurement) AS air_quality_measurement,
           avg(aqi) AS air_quality_aqi
    FROM air_s
    WHERE state_name = 'New York' AND county_name IN ('New York', 'Kings', 'Queens', 'Bronx', 'Richmond')
    GROUP BY 1
),
trips_typed AS (
    SELECT VendorID AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime,
           CAST(passenger_count AS INTEGER) AS passenger_count, trip_distance,
           CAST(RatecodeID AS INTEGER) AS ratecode_id,
           CASE WHEN trim(store_and_fwd_flag, ' ') NOT IN ('', 'NA', 'N/A', 'NULL') THEN trim(store_and_fwd_flag, ' ') END AS store_and_fwd_flag,
           PULocationID AS pu_location_id, DOLocationID AS do_location_id,
           CAST(payment_type AS INTEGER) AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
           improvement_surcharge, total_amount, congestion_surcharge, Airport_fee AS airport_fee
    FROM taxi_trips
),
trips_s AS (
    SELECT DISTINCT t.*, year(tpep_pickup_datetime) AS year, month(tpep_pickup_datetime) AS month
    FROM trips_typed t
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
      AND (passenger_count IS NULL OR passenger_count >= 0)
      AND (trip_distance IS NULL OR isnan(trip_distance) OR trip_distance >= 0)
      AND (pu_location_id IS NULL OR pu_location_id IN (SELECT location_id FROM zones_s))
      AND (do_location_id IS NULL OR do_location_id IN (SELECT location_id FROM zones_s))
),
gold AS (
    SELECT t.*, date_trunc('hour', t.tpep_pickup_datetime) AS pickup_hour,
           pz.zone AS pickup_zone, pz.borough AS pickup_borough,
           dz.zone AS dropoff_zone, dz.borough AS dropoff_borough,
           w.temp, w.rhum, w.prcp, w.coco, w.humidity,
           a.air_quality_measurement, a.air_quality_aqi
    FROM trips_s t
    LEFT JOIN zones_s pz ON t.pu_location_id = pz.location_id
    LEFT JOIN zones_s dz ON t.do_location_id = dz.location_id
    LEFT JOIN weather_s w ON w.year = year(t.tpep_pickup_datetime) AND w.month = month(t.tpep_pickup_datetime)
                         AND w.day = day(t.tpep_pickup_datetime) AND w.hour = hour(t.tpep_pickup_datetime)
    LEFT JOIN air_hourly a ON a.air_quality_hour = date_trunc('hour', t.tpep_pickup_datetime)
)
