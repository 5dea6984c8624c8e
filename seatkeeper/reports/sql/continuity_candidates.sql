-- uses: candidates
SELECT sal_run, choice, src_order, rbd, joined, rbd_2019, cod_nivel_2019 FROM candidates
