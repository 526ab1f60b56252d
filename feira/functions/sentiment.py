"""Lexicon sentiment score as a column expression.

Rules: empty folded text scores NULL. Each negative phrase found as a
substring of the folded text adds 2 to the negative count, once however often
it occurs. Each token in the positive list adds 1 to the positive side (in the
negative list: to the negative side), or to the opposite side when either of
the two preceding tokens is a negator. Words of a phrase count again as tokens.
The score is (pos - neg) / (pos + neg), 0.0 when nothing matched, rounded
half-up to 4 places.

The tokens are split once into an array column and every rule is an array
function (transform, filter, aggregate), so scoring stays inside the JVM with
no Python row loop.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from feira.functions.parse import col_of


@dataclass(frozen=True)
class Lexicon:
    positive: tuple[str, ...]
    negative: tuple[str, ...]
    negators: tuple[str, ...]
    phrases: tuple[str, ...] = field(default_factory=tuple)
    window: int = 2


# A short list of plain Portuguese words (folded), which the published figures are scored with: positive words,
# negative words, negators that flip the next two words, and negative two-word phrases.
CORE_LEXICON = Lexicon(
    positive=("excelente", "adorei", "gostei", "otimo", "lindo", "bom"),
    negative=("ruim", "defeito", "problema", "atrasado", "nao", "nem", "nunca", "nada"),
    negators=("nao", "nem", "nunca", "sem", "nada"),
    phrases=("nao gostei", "nao util"),
)


# Everyday Portuguese of online shopping (folded), for reviews as people write them.
SHOPPING_LEXICON = Lexicon(
    positive=tuple("""
        adorei adoramos adorou agradavel agradeco agil amei amou aprovado aprovada barato bacana bela belo boa boas bom
        bons bonita bonitas bonito bonitos caprichado certinho confiavel confortavel correta corretamente correto
        cuidadoso cumpriu delicado direitinho duravel eficaz eficiencia eficiente encantada encantado excelente
        excelentes facil feliz fofo funciona funcionando gostamos gostando gostei gostoso gostou honesto impecavel
        incrivel intacto legal linda lindas lindo lindos maravilha maravilhosa maravilhoso melhor obrigada
        obrigado otima otimas otimo otimos parabens perfeita perfeitamente perfeito perfeitos pontual pontualidade
        pratico rapida rapidamente rapidez rapidinho rapido recomendo resistente satisfeita satisfeito seguro show
        sucesso super superou surpreendeu top util valeu
    """.split()),
    negative=tuple("""
        abandono absurdo amassada amassado arranhado arrependi atrasada atrasado atrasou atraso cancelar cancelei caro
        danificada danificado decepcao decepcionada decepcionado defeito defeituoso demora demorada demorado demorou
        descaso descumpriu devolucao devolver devolvi diferente dificil engano enganosa errada errado estragado
        estragou extraviado falha falhou falsificado falso falta faltando faltou feia feio fraco fragil fraude
        horrivel incompleta incompleto infelizmente insatisfeita insatisfeito lamentavel lento lixo mancha manchado
        mentira pessima pessimo pior porcaria prejuizo problema problemas quebrada quebrado quebrou rasgado rasgou
        reclamacao reclamar ruim ruins sujo terrivel triste vergonha
    """.split()),
    negators=("nao", "nem", "nunca", "sem", "nada", "jamais"),
    phrases=("nao recebi", "nao chegou", "nao veio", "nao entregaram", "nao foi entregue", "nao gostei", "nunca mais"),
)


def _in(values, c: Column) -> Column:
    return c.isin(*values) if values else F.lit(False)


def count_points(text: Column | str, lexicon: Lexicon = CORE_LEXICON) -> tuple[Column, Column]:
    """Positive and negative points of an already folded text (see module rules)."""
    t = col_of(text)
    tokens = F.split(t, " ")
    phrase_hits = F.lit(0)
    for p in lexicon.phrases:
        phrase_hits = phrase_hits + F.when(F.instr(t, p) > 0, 2).otherwise(0)

    n = F.size(tokens)
    # Token i with its `window` predecessors ('' before the start), zipped once per row so no
    # per-token expression re-reads the array.
    shifted = [
        F.concat(F.array(*[F.lit("")] * back), F.slice(tokens, 1, F.greatest(n - back, F.lit(0)))).alias(f"p{back}")
        for back in range(1, lexicon.window + 1)
    ]
    zipped = F.arrays_zip(tokens.alias("w"), *shifted)

    def contribution(z: Column) -> Column:
        tok = z["w"]
        pos = _in(lexicon.positive, tok)
        neg = _in(lexicon.negative, tok)
        flip = F.lit(False)
        for back in range(1, lexicon.window + 1):
            flip = flip | _in(lexicon.negators, z[f"p{back}"])
        # +1 on the positive side is encoded as 1, on the negative side as -1, no match as 0.
        side = F.when(pos, 1).when(neg, -1).otherwise(0)
        return F.when(flip, -side).otherwise(side)

    sides = F.transform(zipped, contribution)
    n_pos = F.size(F.filter(sides, lambda x: x == 1))
    n_neg = F.size(F.filter(sides, lambda x: x == -1)) + phrase_hits
    return n_pos, n_neg


def score_tokens(text: Column | str, lexicon: Lexicon = CORE_LEXICON) -> Column:
    """Sentiment score of an already folded text (see module rules)."""
    n_pos, n_neg = count_points(text, lexicon)
    total = n_pos + n_neg
    score = F.when(total == 0, F.lit(0.0)).otherwise(
        F.round((n_pos - n_neg).cast("decimal(20,0)") / total.cast("decimal(20,0)"), 4).cast("double")
    )
    return F.when(col_of(text) == "", F.lit(None).cast("double")).otherwise(score)
