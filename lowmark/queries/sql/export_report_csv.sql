-- CSV cannot tell empty text from null.
SELECT if(COLUMNS(*)::VARCHAR = '', NULL, COLUMNS(*)) FROM dispatch_report
