SELECT * REPLACE (uop_nu::VARCHAR AS uop_nu, loc_nu::VARCHAR AS loc_nu, bai_nu::VARCHAR AS bai_nu,
                  uop_qt_guiches::VARCHAR AS uop_qt_guiches, uop_area::VARCHAR AS uop_area)
FROM log_unid_oper
