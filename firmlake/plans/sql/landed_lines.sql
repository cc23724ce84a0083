SELECT dataset,
    f[1] AS c0, f[2] AS c1, f[3] AS c2, f[4] AS c3, f[5] AS c4, f[6] AS c5, f[7] AS c6, f[8] AS c7,
    f[9] AS c8, f[10] AS c9, f[11] AS c10, f[12] AS c11, f[13] AS c12, f[14] AS c13, f[15] AS c14,
    f[16] AS c15, f[17] AS c16, f[18] AS c17, f[19] AS c18, f[20] AS c19, f[21] AS c20, f[22] AS c21,
    f[23] AS c22, f[24] AS c23, f[25] AS c24, f[26] AS c25, f[27] AS c26, f[28] AS c27, f[29] AS c28,
    f[30] AS c29
FROM ${delivered_fields}
