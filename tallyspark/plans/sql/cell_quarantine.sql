-- cell_quarantine: independent DuckDB statement of the result, ranking row by row.
, raw AS (SELECT export_file, row_no, survey_code, var_name, raw_value FROM (SELECT export_file, row_no, survey_code, A101, A202, A203_01, A203_02, A203_03, A203_04, A203_05, A203_06, A301_01, A301_02, A301_03, A301_04, A301_05, A301_06, A301_07, A301_08, A302_01, A302_02, A302_03, A302_04, A302_05, A302_06, A302_07, A302_08, A305_01, A305_02, A305_03, A305_04, A305_05, A305_06, A305_07, A305_08, A401, A402, A501_01, A501_02, A501_03, A501_04, A501_05, A501_06, A501_07, A601, A602 FROM rows_1)
          UNPIVOT (raw_value FOR var_name IN (A101, A202, A203_01, A203_02, A203_03, A203_04, A203_05, A203_06, A301_01, A301_02, A301_03, A301_04, A301_05, A301_06, A301_07, A301_08, A302_01, A302_02, A302_03, A302_04, A302_05, A302_06, A302_07, A302_08, A305_01, A305_02, A305_03, A305_04, A305_05, A305_06, A305_07, A305_08, A401, A402, A501_01, A501_02, A501_03, A501_04, A501_05, A501_06, A501_07, A601, A602)))
SELECT * FROM raw WHERE length(trim(raw_value, ' ' || chr(9) || chr(10) || chr(13))) > 0 AND CASE WHEN regexp_full_match(trim(raw_value, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(raw_value, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END IS NULL
