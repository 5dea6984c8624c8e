"""End-to-end example data: nine synthetic raw files and their hand-computed expected outputs."""

from pathlib import Path

RAW_FILES = {
    "declaration_log": """\
rbd|id_log_cupo|fecha_ultima_actualizacion|cargado_vitrina
100|1|2018-07-20 09:00:00|1
100|1|2018-07-01 09:00:00|1
100|2|2018-07-10 09:00:00|1
100|3|2018-07-25 09:00:00|0
200|4|sin fecha|1
200|4|2018-07-05 09:00:00|1
300|5|2018-07-05 09:00:00|1
""",
    "course_lines": """\
id_log_cupo|rbd|id_sede_anexo|cod_ens|cod_gra|cod_esp|tipo_alumnado|tipo_jornada|total_cupos|note
1|100||110|1|0|3|1|30|loses to a higher id although updated later
2|100||110|1|99|3|1|35|a filler specialty becomes 0
3|100||110|1|0|3|1|50|not published
1|100|8|110|2||3|1|28|a null campus number becomes 1
2|100|8|110|2|0|3|1|0|zero seats do not cancel the line above
2|100|7|110|2|9999|3|1|20|ties with the next line and loses
2|100|7|110|2|x|3|1|18|campus 2 and a junk specialty
4|200|55|410|3|41001|3|1|40.9|unknown annex and truncated seats
4|200||110|3|0|3||25|a null shift matches a null shift
4|200||110|4|99|3|1|25|the catalog keeps its 99 so nothing matches
4|200||110|1|0|3|1|abc|junk seats
4|200||110|1|0|3|1|NaN|NaN is not positive
4|200||110|2|0|3|1|0.5|has seats and is offered with 0
5|300||110|1|0|3|1|30|the school does not take part
""",
    "annexes": "id_anexo;n_correlativo\n7;2\n8;\n",
    "course_catalog": """\
COD_CURSO; Cod_Nivel ;COD_GRA;COD_ENS;COD_ESP;COD_SEDE;COD_GENERO;COD_JOR
9001;1;1;110;0;1;3;1
9002;2;2;110;;1;3;1
9003;2;2;110;0;2;3;1
9004;11;3;410;41001;1;3;1
9005;3;3;110;0;1;3;
9006;4;4;110;99;1;3;1
""",
    "schools": "rbd,nombre\n100,Escuela Ñandú\n200,Liceo Río Claro\n",
    "enrollments": """\
sal_run;rbd;fecha_incorporacion;fecha_retiro;cod_ens;cod_gra;sal_fec_nac;cod_region;tipo_dependencia;note
1;100;2018-03-01;;10;4;2015-03-31;13;1;turns 4 on the cutoff
2;100;2018-03-01;;10;4;2015-04-01;13;1;one day too young
3;100;2018-03-01;2018-06-01;110;1;2011-05-05;13;1;withdrawn
4;100;2018-03-01;01/06/2018;110;1;2012-02-29;13;2;an unreadable withdrawal date means active
5;100;2018-03-01;;165;1;1990-01-01;13;1;not regular education
6;100;2018-03-01;;10;3;2014-12-01;13;1;level -2
7;100;2018-03-01;;110;1;;13;1;no birth date
8;100;2018-03-01;;310;4;2000-08-08;13;1;level 13 is not offered
9;400;2018-03-01;;110;1;2011-05-05;5;3;merged into 100
10;500;2018-03-01;;110;1;2011-05-05;5;3;one hop ends at 400 which has no offer
11;600;2018-03-01;;110;1;2011-05-05;5;3;two principals and the higher school wins
12;100;2018-03-01;;110;1;2011-05-05;13;3;the older record keeps the seat
12;300;2018-08-01;;110;1;2011-05-05;8;3;newer but no offer
13;200;;;110;1;2011-05-05;8;3;a null date loses
13;100;2018-03-01;;110;1;2011-05-05;99;9;unknown report codes
14;200;2018-03-01;;110;2;2010-05-05;8;6;full tie and first in the file
14;200;2018-03-01;;110;1;2010-05-05;8;6;full tie and second in the file
15;200;2018-03-01;;110;1;2011-05-05;8;3;older
15;100;2018-7-2;;110;1;2011-05-05;;5;newer with an unpadded date and no region
16;100;2018-03-01;;110;9;2011-05-05;13;1;the grade has no level
""",
    "level_codes": "cod_ens,cod_gra,cod_nivel\n10,3,-2\n10,4,-1\n10,5,0\n110,1,1\n110,2,2\n165,1,1\n310,4,12\n",
    "mergers": "rbd;rbd_principal\n400;100\n500;400\n600;100\n600;200\n200;\n",
    "supplied_offer": "rbd|cod_nivel\n100|-1\n100|0\n100|1\n100|2\n100|2\n200|2\n200|3\n",
}

EXPECTED_OFFER = """\
rbd|cod_nivel|cod_curso|total_cupos
100|1|9001|35
100|2|9002|28
100|2|9003|18
200|2|9002|0
200|11|9004|40
200|3|9005|25
"""

EXPECTED_ROSTER = """\
sal_run|rbd_2019|cod_nivel_2019
1|100|0
4|100|2
9|100|2
11|200|2
12|100|2
13|100|2
14|200|3
15|100|2
"""


def write_example(data_dir: Path, **overrides: str) -> dict[str, str]:
    """Write the raw files, applying any content `overrides`, and return their paths."""
    for name, text in (RAW_FILES | overrides).items():
        (data_dir / f"{name}.csv").write_text(text, encoding="latin-1")
    return {name: str(data_dir / f"{name}.csv") for name in RAW_FILES}


def read_output_text(path: Path) -> str:
    """Concatenate the part files of an output directory in filename order, keeping a single header."""
    parts = [
        part.read_text(encoding="utf-8").partition("\n")
        for part in sorted(path.glob("part-*"))
    ]
    (header,) = {header for header, _, _ in parts}
    return header + "\n" + "".join(body for _, _, body in parts)
