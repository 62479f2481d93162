SELECT f[1] AS sessionid,
  coalesce(CASE WHEN regexp_matches(f[2], '^[+-]?[0-9]+$') THEN TRY_CAST(f[2] AS INTEGER) END, 0) AS advertisersid,
  coalesce(CASE WHEN regexp_matches(f[3], '^[+-]?[0-9]+$') THEN TRY_CAST(f[3] AS INTEGER) END, 0) AS adorderid,
  coalesce(CASE WHEN regexp_matches(f[4], '^[+-]?[0-9]+$') THEN TRY_CAST(f[4] AS INTEGER) END, 0) AS adcreativeid,
  coalesce(CASE WHEN regexp_matches(f[5], '^[+-]?[0-9]+$') THEN TRY_CAST(f[5] AS INTEGER) END, 0) AS adplatformproviderid,
  f[6] AS sdkversion,
  f[7] AS adplatformkey,
  coalesce(CASE WHEN regexp_matches(f[8], '^[+-]?[0-9]+$') THEN TRY_CAST(f[8] AS INTEGER) END, 0) AS putinmodeltype,
  coalesce(CASE WHEN regexp_matches(f[9], '^[+-]?[0-9]+$') THEN TRY_CAST(f[9] AS INTEGER) END, 0) AS requestmode,
  coalesce(CASE WHEN regexp_matches(regexp_replace(f[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(f[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END, 0.0) AS adprice,
  coalesce(CASE WHEN regexp_matches(regexp_replace(f[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(f[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END, 0.0) AS adppprice,
  f[12] AS requestdate,
  f[13] AS ip,
  f[14] AS appid,
  f[15] AS appname,
  f[16] AS uuid,
  f[17] AS device,
  coalesce(CASE WHEN regexp_matches(f[18], '^[+-]?[0-9]+$') THEN TRY_CAST(f[18] AS INTEGER) END, 0) AS client,
  f[19] AS osversion,
  f[20] AS density,
  coalesce(CASE WHEN regexp_matches(f[21], '^[+-]?[0-9]+$') THEN TRY_CAST(f[21] AS INTEGER) END, 0) AS pw,
  coalesce(CASE WHEN regexp_matches(f[22], '^[+-]?[0-9]+$') THEN TRY_CAST(f[22] AS INTEGER) END, 0) AS ph,
  f[23] AS long,
  f[24] AS lat,
  f[25] AS provincename,
  f[26] AS cityname,
  coalesce(CASE WHEN regexp_matches(f[27], '^[+-]?[0-9]+$') THEN TRY_CAST(f[27] AS INTEGER) END, 0) AS ispid,
  f[28] AS ispname,
  coalesce(CASE WHEN regexp_matches(f[29], '^[+-]?[0-9]+$') THEN TRY_CAST(f[29] AS INTEGER) END, 0) AS networkmannerid,
  f[30] AS networkmannername,
  coalesce(CASE WHEN regexp_matches(f[31], '^[+-]?[0-9]+$') THEN TRY_CAST(f[31] AS INTEGER) END, 0) AS iseffective,
  coalesce(CASE WHEN regexp_matches(f[32], '^[+-]?[0-9]+$') THEN TRY_CAST(f[32] AS INTEGER) END, 0) AS isbilling,
  coalesce(CASE WHEN regexp_matches(f[33], '^[+-]?[0-9]+$') THEN TRY_CAST(f[33] AS INTEGER) END, 0) AS adspacetype,
  f[34] AS adspacetypename,
  coalesce(CASE WHEN regexp_matches(f[35], '^[+-]?[0-9]+$') THEN TRY_CAST(f[35] AS INTEGER) END, 0) AS devicetype,
  coalesce(CASE WHEN regexp_matches(f[36], '^[+-]?[0-9]+$') THEN TRY_CAST(f[36] AS INTEGER) END, 0) AS processnode,
  coalesce(CASE WHEN regexp_matches(f[37], '^[+-]?[0-9]+$') THEN TRY_CAST(f[37] AS INTEGER) END, 0) AS apptype,
  f[38] AS district,
  coalesce(CASE WHEN regexp_matches(f[39], '^[+-]?[0-9]+$') THEN TRY_CAST(f[39] AS INTEGER) END, 0) AS paymode,
  coalesce(CASE WHEN regexp_matches(f[40], '^[+-]?[0-9]+$') THEN TRY_CAST(f[40] AS INTEGER) END, 0) AS isbid,
  coalesce(CASE WHEN regexp_matches(regexp_replace(f[41], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(f[41], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END, 0.0) AS bidprice,
  coalesce(CASE WHEN regexp_matches(regexp_replace(f[42], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(f[42], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END, 0.0) AS winprice,
  coalesce(CASE WHEN regexp_matches(f[43], '^[+-]?[0-9]+$') THEN TRY_CAST(f[43] AS INTEGER) END, 0) AS iswin,
  f[44] AS cur,
  coalesce(CASE WHEN regexp_matches(regexp_replace(f[45], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(f[45], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END, 0.0) AS rate,
  coalesce(CASE WHEN regexp_matches(regexp_replace(f[46], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(f[46], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END, 0.0) AS cnywinprice,
  f[47] AS imei,
  f[48] AS mac,
  f[49] AS idfa,
  f[50] AS openudid,
  f[51] AS androidid,
  f[52] AS rtbprovince,
  f[53] AS rtbcity,
  f[54] AS rtbdistrict,
  f[55] AS rtbstreet,
  f[56] AS storeurl,
  f[57] AS realip,
  coalesce(CASE WHEN regexp_matches(f[58], '^[+-]?[0-9]+$') THEN TRY_CAST(f[58] AS INTEGER) END, 0) AS isqualityapp,
  coalesce(CASE WHEN regexp_matches(regexp_replace(f[59], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(f[59], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END, 0.0) AS bidfloor,
  coalesce(CASE WHEN regexp_matches(f[60], '^[+-]?[0-9]+$') THEN TRY_CAST(f[60] AS INTEGER) END, 0) AS aw,
  coalesce(CASE WHEN regexp_matches(f[61], '^[+-]?[0-9]+$') THEN TRY_CAST(f[61] AS INTEGER) END, 0) AS ah,
  f[62] AS imeimd5,
  f[63] AS macmd5,
  f[64] AS idfamd5,
  f[65] AS openudidmd5,
  f[66] AS androididmd5,
  f[67] AS imeisha1,
  f[68] AS macsha1,
  f[69] AS idfasha1,
  f[70] AS openudidsha1,
  f[71] AS androididsha1,
  f[72] AS uuidunknow,
  f[73] AS userid,
  coalesce(CASE WHEN regexp_matches(f[74], '^[+-]?[0-9]+$') THEN TRY_CAST(f[74] AS INTEGER) END, 0) AS iptype,
  coalesce(CASE WHEN regexp_matches(regexp_replace(f[75], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(f[75], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END, 0.0) AS initbidprice,
  coalesce(CASE WHEN regexp_matches(regexp_replace(f[76], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(f[76], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END, 0.0) AS adpayment,
  coalesce(CASE WHEN regexp_matches(regexp_replace(f[77], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(f[77], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END, 0.0) AS agentrate,
  coalesce(CASE WHEN regexp_matches(regexp_replace(f[78], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(f[78], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END, 0.0) AS lomarkrate,
  coalesce(CASE WHEN regexp_matches(regexp_replace(f[79], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(f[79], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END, 0.0) AS adxrate,
  f[80] AS title,
  f[81] AS keywords,
  f[82] AS tagid,
  f[83] AS callbackdate,
  f[84] AS channelid,
  coalesce(CASE WHEN regexp_matches(f[85], '^[+-]?[0-9]+$') THEN TRY_CAST(f[85] AS INTEGER) END, 0) AS mediatype
FROM (SELECT string_split(line, ',') AS f FROM ad_log_lines) WHERE len(f) >= 85
