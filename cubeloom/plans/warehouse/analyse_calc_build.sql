WITH lines AS (
    SELECT periode, version_fpm, imputation, organisation, ressource,
        cell['Prod_val_regie'] AS prod_val_regie,
        cell['Jours_produits_regie'] AS jours_produits_regie,
        cell['Jours_imputés'] AS jours_imputes,
        cell['Jours_consommés'] AS jours_consommes,
        cell['Jours Produits & Absences'] AS jours_produits_et_absences,
        cell['Jours absences'] AS jours_absences,
        cell['Jours Vendus'] AS jours_vendus,
        cell['Jours Achetés'] AS jours_achetes,
        cell['Jours Achetés (Raf)'] AS jours_achetes_raf,
        cell['Jours Achetés (YTD)'] AS jours_achetes_ytd,
        cell['TJM Annuel'] AS tjm_annuel,
        cell['TJM Mensuel'] AS tjm_mensuel,
        cell['TJM Annuel Acheté'] AS tjm_annuel_achete,
        cell['TJM Mensuel Acheté'] AS tjm_mensuel_achete,
        cell['RAF_jours_produits_regie'] AS raf_jours_produits_regie,
        cell['Raf_prod_val_regie'] AS raf_prod_val_regie,
        cell['Raf_prod_jh_forfait'] AS raf_prod_jh_forfait,
        cell['Raf_prod_val_forfait'] AS raf_prod_val_forfait,
        cell['Marge HT Régie'] AS marge_ht_regie,
        cell['Marge HT Forfait'] AS marge_ht_forfait,
        cell['Valorisation_jours_conso'] AS valorisation_jours_conso,
        cell['Valorisation'] AS valorisation,
        cell['Valorisation Acheté'] AS valorisation_achete,
        cell['Valorisation Vendu'] AS valorisation_vendu,
        cell['Montant Acheté (Raf)'] AS montant_achete_raf,
        cell['Montant Acheté (YTD)'] AS montant_achete_ytd,
        cell['Effectif mensuel'] AS effectif_mensuel,
        * EXCLUDE (
            periode, version_fpm, imputation, organisation, ressource, has_measure, cell,
                jours_ouvres
        ),
        periode[:4] AS annee,
        periode[6:] AS mois,
        jours_ouvres,
        list_sum([0, marge_ht_regie, marge_ht_forfait]) AS marge_ht,
        ifnull(tjm_mensuel, tjm_annuel) AS tjm,
        ifnull(tjm_mensuel_achete, tjm_annuel_achete) AS tjm_achete,
        if(forfait_regie = 'Forfait', jours_imputes, jours_produits_regie)
            AS jours_produits_redresses
    FROM wide_rows
),
accumulated AS (
    SELECT *,
        sum(prod_val_regie) OVER so_far AS prod_val_regie_ytd,
        sum(jours_produits_regie) OVER so_far AS jours_produits_regie_ytd,
        sum(jours_imputes) OVER so_far AS jours_imputes_ytd,
        sum(jours_consommes) OVER so_far AS jours_consommes_ytd,
        sum(jours_produits_redresses) OVER so_far AS jours_produits_redresses_ytd,
        sum(marge_ht) OVER so_far AS marge_ht_ytd,
        sum(marge_ht_regie) OVER so_far AS marge_ht_regie_ytd,
        sum(jours_ouvres) OVER so_far AS capacity,
        coalesce(forfait_regie, 'Forfait') = 'Forfait' AS at_day_rate,
        if(ressource = 'Surproduction', NULL, tjm) AS day_rate,
        nullif(round(jours_produits_redresses::DECIMAL(38, 9), 2)::DOUBLE, 0) AS billable_days
    FROM lines
    WINDOW so_far AS (
        PARTITION BY version_fpm, imputation, organisation, ressource, annee
        ORDER BY periode, [
            ifnull('+' || attribute, '') FOR attribute IN [
                forfait_regie, is_projet, bu, cdp, client_id, client_name, imputation_name,
                fpm_annee, fpm_mois, fpm_alias, fpm_currentmonth, previousfpm, nextfpm, fpm_type
            ]
        ], jours_ouvres
        ROWS UNBOUNDED PRECEDING
    )
)
SELECT * EXCLUDE (capacity, at_day_rate, day_rate, billable_days),
    if(at_day_rate, jours_produits_redresses * day_rate, prod_val_regie) AS production_theorique,
    if(billable_days IS NULL, NULL, if(at_day_rate, day_rate, prod_val_regie / billable_days))
        AS tjm_theorique,
    jours_produits_et_absences / jours_ouvres AS taux_utilisation,
    jours_produits_redresses_ytd / capacity AS taux_utilisation_ytd
FROM accumulated
